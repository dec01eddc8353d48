"""Writers of archives and text reports."""
