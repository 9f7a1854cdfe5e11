"""Logic that jobs of several modules share: parsing text, ordering huge groups, and running actions at once."""
