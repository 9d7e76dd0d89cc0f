"""Readers: layer tables, landing-folder files (CSV and workbooks), and JDBC tables."""
