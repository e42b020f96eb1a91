"""Generic DataFrame operators: projections, profiles, joins, aggregates,
statistics, calendar sequences, text features and models."""
