"""Readers that turn raw inputs (text, HTML, archives, side files) into DataFrames."""
