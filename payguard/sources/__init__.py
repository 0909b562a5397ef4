"""Readers and writers for the payment feed, scoring requests and service logs."""
