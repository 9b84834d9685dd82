"""Reading tables and delivered JSON Lines, validating, ingesting, merging and converting them."""
