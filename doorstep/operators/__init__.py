"""DataFrame transformations. Surveys are identified by a column and never processed in a loop."""
