"""Jobs: each takes a session and the folder holding the project tables, reads what it
needs, and returns its result as a DataFrame (writing tables where the job keeps state)."""
