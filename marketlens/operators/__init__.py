"""DataFrame operators: indicators, star-schema views, aggregates, screens,
staging and loads, dimension maintenance, data checks, row-level access,
the run log, incremental extracts, reshaping and marts."""
