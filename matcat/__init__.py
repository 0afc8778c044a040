"""matcat: jobs for running a large collection of sparse matrices as Spark tables.

The library parses catalog text snapshots, detail pages and landed matrix
files into DataFrames and answers selection, lookup, listing, landing and
audit questions over them.  Every function takes and returns DataFrames;
nothing assumes that a catalog, a page set or a matrix is small.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
