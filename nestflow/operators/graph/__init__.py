"""Graph export of territory data and analysis of groups that share municipalities."""
