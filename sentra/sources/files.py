"""Writing one named file per group of rows, from executor tasks.

Spark's own writers name their part files; when the file names are part of the
data (a text file per source path), each task writes its groups through
``pyarrow.fs``, which reaches local disks, HDFS and object stores alike. Rows
arrive sorted by file, so a task has one file open at a time and holds no more
than a batch of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _writer(root: str):
    def run(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        uri = root
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + "/" + uri[len("file:"):].lstrip("/")
        fs, base = pafs.FileSystem.from_uri(uri)
        current, out, written = None, None, 0
        for pdf in batches:
            for name, pieces in pdf.groupby("target", sort=False)["text"]:
                if name != current:
                    if out:
                        out.close()
                    target = f"{base.rstrip('/')}/{name}"
                    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    current, out = name, fs.open_output_stream(target)
                    written += 1
                out.write("".join(pieces).encode("utf-8"))
        if out:
            out.close()
        yield pd.DataFrame({"files": [written]})
    return run


def write_named_files(df: DataFrame, root: str, target: str, text: str, order: str) -> int:
    """Write rows to files: column ``target`` is the relative path, ``text`` the content
    piece, ``order`` the order of pieces within a file. Returns the file count."""
    keyed = df.select(F.col(target).alias("target"), F.col(text).alias("text"),
                      F.col(order).alias("_order"))
    out = (keyed.repartition("target").sortWithinPartitions("target", "_order")
           .select("target", "text").mapInPandas(_writer(root), "files long"))
    return int(out.agg(F.sum("files")).first()[0] or 0)
