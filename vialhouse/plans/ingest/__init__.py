"""Ingestion jobs that turn raw landed files into clean, numbered CSV records."""
