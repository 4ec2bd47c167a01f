"""Jobs: each takes a session and the folder of source tables and returns a DataFrame."""
