"""CSV export of the reporting view, read back with its declared types."""

from __future__ import annotations

import os
import shutil
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine import schemas

_FORMAT = {"encoding": "UTF-8", "escape": '"'}
_WRITE = _FORMAT | {"quoteAll": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Rows that one task puts into the file, or reads from it, at a time.
PART_ROWS = 200_000
_RECORDS_PER_BATCH = 10_000


def export_catalog_csv(rows: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write reporting-view rows as UTF-8 CSV with a header, quoting values so
    commas, quotes and line breaks survive, and read the file back typed.

    ``single_file`` gives the one-file download a dashboard offers. In a folder that
    all executors share as files, many tasks write that file and read it back, each
    its own stretch. Other stores take no writes inside a file, so there one task
    writes it; for very large exports turn ``single_file`` off there and let every
    task write its own part file.
    ``path`` must not exist yet.
    Empty and NULL text both read back as NULL.
    """
    spark = rows.sparkSession
    out = rows.select(*[F.col(f.name) for f in schemas.CATALOG_VIEW.fields])
    folder = _shared_folder(spark, path) if single_file else None
    if folder:
        # The parts lie beside the export, in the same store, until they are in the file.
        parts = f"{path.rstrip('/')}-parts-{os.urandom(6).hex()}"
        back = _read_stretches(spark, *_write_stretches(out, folder, parts))
    else:
        out = out.repartition(1) if single_file else out
        out.write.mode("errorifexists").options(header=True, **_WRITE).csv(path)
        back = spark.read.schema(schemas.CATALOG_VIEW).options(header=True, multiLine=True, **_FORMAT).csv(path)
    return back.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schemas.CATALOG_VIEW.fields
    ])


def _shared_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain folder name, or None if it lies in a store that is not mounted as files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(place)
    return place.toUri().getPath() if urlsplit(place.toString()).scheme == "file" else None


def _write_stretches(out: DataFrame, folder: str, parts_path: str) -> tuple[str, list[tuple[int, int]]]:
    """Write ``out`` as one CSV file in the new ``folder``, by way of part files in the new
    ``parts_path``; returns the file and, for each stretch of whole records in it, the first byte
    and the byte after the last."""
    try:
        os.makedirs(folder)
    except FileExistsError:
        raise AnalysisException(f"The export folder {folder} exists already.") from None
    spark = out.sparkSession
    out.write.mode("errorifexists").options(header=False, maxRecordsPerFile=PART_ROWS, **_WRITE).csv(parts_path)
    parts_folder = _shared_folder(spark, parts_path)
    target = os.path.join(folder, "catalog.csv")
    with open(target, "wb") as file:
        end = file.write((",".join(f'"{c}"' for c in out.columns) + "\n").encode())
    parts, stretches = sorted(x for x in os.listdir(parts_folder) if x.endswith(".csv")), []
    for part in parts:
        start, end = end, end + os.path.getsize(os.path.join(parts_folder, part))
        stretches.append((start, end))

    def place(row):
        with open(os.path.join(parts_folder, parts[row["id"]]), "rb") as part, open(target, "r+b") as file:
            file.seek(stretches[row["id"]][0])
            shutil.copyfileobj(part, file, 1 << 20)

    if parts:
        spark.range(0, len(parts), 1, len(parts)).foreach(place)
    shutil.rmtree(parts_folder)
    return target, stretches


def _read_stretches(spark: SparkSession, file: str, stretches: list[tuple[int, int]]) -> DataFrame:
    """The records of a CSV file, one task per stretch of it."""
    import pyarrow as pa

    def records(start, end):
        with open(file, "rb") as lines:
            lines.seek(start)
            record, quotes = b"", 0
            while start < end:
                line = lines.readline()
                start, record, quotes = start + len(line), record + line, quotes + line.count(b'"')
                # Quotes inside values are doubled, so an odd count means a line break inside a value.
                if quotes % 2 == 0:
                    yield record[:-1]
                    record = b""

    def read(batches):
        for batch in batches:
            for i in batch.column("id").to_pylist():
                found = []
                for record in records(*stretches[i]):
                    found.append(record)
                    if len(found) == _RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["record"])
                        found = []
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["record"])

    texts = spark.range(0, len(stretches), 1, max(1, len(stretches))).mapInArrow(read, "record string")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CATALOG_VIEW.fields)
    options = {"multiLine": "true", "lineSep": "\n", **_FORMAT}
    return texts.select(F.from_csv("record", schema, options).alias("row")).select("row.*")
