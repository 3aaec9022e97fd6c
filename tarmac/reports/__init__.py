"""Reports on delays and cancellations.

Each report takes fact and dimension DataFrames, so it can run on either warehouse tables or views
over an archive. Each is followed by a wrapper function that runs it on an archive.
"""
