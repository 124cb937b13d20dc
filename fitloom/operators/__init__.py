"""Dataset-agnostic DataFrame operators, parameterised by column name.

Operators treat only null as missing; `fitloom.sources.tables` converts NaN and infinite
values to null on ingestion.
"""
