"""Write text files named by a column. Spark's writers generate their own file names, so tasks write these directly."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from etalage.session import limit_arrow_batch_size, register_pickle_by_value
from etalage.sources.filesystem import FileSystem

register_pickle_by_value(__name__)

# Spark's readers skip names that start with '_'.
REPLACED_FOLDER = "_replaced"


class FileEnvelope(NamedTuple):
    """The text written before, between and after a file's lines."""

    head: str
    separator: str
    tail: str


def write_named_files(
    lines: DataFrame, folder: str, envelope: FileEnvelope, per_task: bool = False
) -> None:
    """Write consecutive ``lines`` (``file_name``, ``line``) sharing a name to one UTF-8 file directly in ``folder``.

    Lines are streamed to a hidden temporary file that is renamed atomically, so readers and retried tasks never see
    a partial file. An existing file with the same name is backed up to '_replaced'; other files are untouched. All
    lines for a name must be in one partition, unless ``per_task`` is set, which prefixes names with the partition ID.
    """
    limit_arrow_batch_size(lines.sparkSession)
    hadoop_fs = FileSystem(lines.sparkSession, folder)
    hadoop_fs.make_folder(folder)
    folder_uri = quote(hadoop_fs.qualified(folder), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in groupby(rows, itemgetter(0)):
            if "/" in name or name.startswith((".", "_")):
                raise ValueError(f"{name!r} is not the name of a visible file")
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{name}"
                if per_task
                else name
            )
            temp_path = f"{root}/_{uuid.uuid4().hex}.draft"
            with arrow_fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for index, (_, line) in enumerate(file_rows):
                    stream.write(
                        (
                            (envelope.separator if index else envelope.head) + line
                        ).encode()
                    )
                stream.write(envelope.tail.encode())
            if arrow_fs.get_file_info(f"{root}/{name}").is_file:
                arrow_fs.create_dir(f"{root}/{REPLACED_FOLDER}")
                arrow_fs.copy_file(
                    f"{root}/{name}",
                    f"{root}/{REPLACED_FOLDER}/{uuid.uuid4().hex[:8]}-{name}",
                )
            arrow_fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"file_name": [name]})

    lines.select("file_name", "line").mapInArrow(
        write_partition, "file_name string"
    ).write.format("noop").mode("append").save()
