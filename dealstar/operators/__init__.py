"""DataFrame -> DataFrame operators over the feeds and the star."""
