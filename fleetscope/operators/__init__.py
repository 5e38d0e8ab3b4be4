"""DataFrame operators: screen, rollup, summary, views, series, reports, repair."""
