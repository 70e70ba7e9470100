"""Jobs for the study. Each takes a SparkSession and the input directory, and returns a DataFrame."""
