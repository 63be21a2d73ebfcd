"""Jobs: each composes operators over the input tables and returns (and where
asked, publishes) its result. Every job takes the Spark session and the folder
that holds the input tables."""
