"""DataFrame -> DataFrame steps: cleaning, joins, rankings, profiles and feed checks."""
