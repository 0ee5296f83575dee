"""Reports on posts, written as DataFrame transformations independent of the data source."""
