"""DataFrame-to-DataFrame operators of the payment analytics."""
