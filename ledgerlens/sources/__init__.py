"""Readers: statement tables and the CSV records rebuilt from their lines."""
