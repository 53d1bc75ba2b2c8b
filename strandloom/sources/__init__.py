"""Input readers. Text formats are parsed from a DataFrame of numbered lines, loaded from text files or Parquet."""
