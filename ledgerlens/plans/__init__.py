"""Whole jobs that chain the operators from statement tables to report files."""
