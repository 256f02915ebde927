"""Table-level operators: layouts, views, reports, rankings and analyses."""
