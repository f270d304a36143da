"""custodia: governed analytics over sensitive student-record tables, on Spark.

The package turns the access rules of a student-records database (role grants,
clearance levels, own-record scope, column encryption, small-group suppression,
validated writes) into DataFrame operators.  Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so the same code
answers one request or a log of millions.

Layout:
  schemas      table schemas, keys, references and row rules, as data
  sources      typed table reads, the portal request log, bulk loads, JSON export
  functions    column-level helpers: AES cells, JSON body fields, text, labels
  operators    policy checks, governed reads, safe aggregates, writes, integrity
  plans        whole jobs over a folder of tables, which read and write Parquet
  streaming    Structured Streaming versions of ingestion and write appliers
"""

from custodia.errors import AccessDenied

__all__ = ["AccessDenied"]
