"""Column expressions: CSV fields, values, statement labels and merchants."""
