"""DataFrame operators: feed parsing, spatial joins, aggregates, sequences, graphs and sketches."""
