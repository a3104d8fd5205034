"""rosterflow: mailing-list segment export, deduplication and audience loading on Spark.

Segments, members, pages and batch results are DataFrames. Every operator is a
function from DataFrames to a DataFrame, so all segments are handled in one plan
and no member row passes through the Spark driver.
"""

__version__ = "0.1.0"
