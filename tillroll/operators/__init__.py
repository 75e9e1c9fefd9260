"""DataFrame transformations of canonical sales rows and their results."""
