"""Column names, orders and fixed values shared by the operators."""

from __future__ import annotations

# The ten member columns of an exported segment CSV, in the order of the paged export.
MEMBER_COLUMNS = (
    "email_address",
    "status",
    "FNAME",
    "LNAME",
    "CITY",
    "PROVINCE",
    "ZIP_CODE",
    "YEAR",
    "MAKE",
    "MODEL",
)

# The two primary member fields; every other member column is a merge field.
PRIMARY_COLUMNS = ("email_address", "status")

# Merge-field tags carried by a member, in export order.
TAGS = MEMBER_COLUMNS[2:]

# Column order of members decoded from a batch export result.
BATCH_COLUMN_ORDER = (
    "email_address",
    "status",
    "FNAME",
    "LNAME",
    "PROVINCE",
    "CITY",
    "ZIP_CODE",
    "MAKE",
    "MODEL",
    "YEAR",
)

# Bytes of the CSV header line "email_address,status,...,MODEL\n".
CSV_HEADER_BYTES = len(",".join(MEMBER_COLUMNS)) + 1

# Batch operation statuses in the order a batch moves through them.
BATCH_STATUS_ORDER = ("pending", "preprocessing", "started", "finalizing", "finished")

# The YEAR value used when a row has no usable year.
MISSING_YEAR = 9999

# Name given to the concatenation of all fitments.
MERGED_FITMENTS_NAME = "all_fitments_merged"

# Merge-field tags a new audience does not copy from its template.
TEMPLATE_EXCLUDED_TAGS = ("FNAME", "LNAME")

# Audience whose settings and merge fields new audiences copy by default.
DEFAULT_TEMPLATE_NAME = "Template Master Audience"

# The JSON reader's own limit of 20 million characters a string would drop long values.
WHOLE_STRINGS = {"maxStringLen": str(2**31 - 1)}
