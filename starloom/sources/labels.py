"""Parse code-to-label mappings from SAS format definition files.

A format's *block* runs from the first occurrence of its name anywhere in the file to the next
semicolon. After the block's first line, each line of the form `code = label` defines one code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import strip

_DEFINITION_PATTERN = r"(?<=\n)[^=\n]*+=[^=\n]*+(?!=)"


def remove_tabs(files_df: DataFrame) -> DataFrame:
    """Return (file_key, body) with all tabs removed, since they are only used for formatting."""
    return files_df.select("file_key", F.replace("body", F.lit("\t")).alias("body"))


def extract_format_blocks(files_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Return (file_key, format, block, problem) for each file and format.

    `problem` is 'absent' if the format name is not in the file and 'unclosed' if no semicolon
    follows the name. In both cases `block` is null.
    """
    file_formats_df = remove_tabs(files_df).withColumn(
        "format", F.explode(F.lit(list(formats)))
    )
    block = F.regexp_substr(
        "body", F.concat(F.lit(r"\Q"), "format", F.lit(r"\E[^;]*+(?=;)"))
    )
    problem = F.when(~F.contains("body", "format"), "absent").when(
        F.isnull("block"), "unclosed"
    )
    return (
        file_formats_df.withColumn("block", block)
        .withColumn("problem", problem)
        .drop("body")
    )


def parse_block_labels(blocks_df: DataFrame) -> DataFrame:
    """Parse blocks into (file_key, format, code, label), unquoting and trimming codes and labels.

    If a code is defined more than once, the last definition is used.
    """
    definitions = F.regexp_extract_all(
        F.replace("block", F.lit("'")), F.lit(_DEFINITION_PATTERN), 0
    )
    return (
        blocks_df.select(
            "file_key", "format", F.posexplode(definitions).alias("place", "definition")
        )
        .groupBy(
            "file_key",
            "format",
            strip(F.substring_index("definition", "=", 1)).alias("code"),
        )
        .agg(
            strip(F.substring_index(F.max_by("definition", "place"), "=", -1)).alias(
                "label"
            )
        )
    )
