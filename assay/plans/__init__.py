"""Jobs built from the operators.

Each job function takes a SparkSession and the folder holding the stored
tables and returns a DataFrame; building blocks take and return DataFrames.
"""
