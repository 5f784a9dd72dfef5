"""Append-only outputs, committed together atomically for each batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tideline.runtime.files import NewFolder
from tideline.runtime.scratch import write_and_count
from tideline.runtime.session import map_concurrently
from tideline.sinks.commits import CommitLog, format_commit_folder

# Each batch replaces this output instead of appending to it.
STATE_OUTPUT = "state"

_OUTPUT_COL = "journal_output"


class MultiOutput(NamedTuple):
    """Rows for multiple outputs, written in a single pass.

    ``output`` gives each row's output name, and ``columns`` maps each output to its columns.
    """

    rows: DataFrame
    output: Column
    columns: Mapping[str, Sequence[str]]


class Journal(CommitLog):
    """Multiple named Parquet outputs, such as windows and late events, sharing one commit log.

    A ``STATE_OUTPUT`` written by this application is deleted once the next commit supersedes it.
    """

    def write(self, outputs: Mapping[str, DataFrame | MultiOutput]) -> dict[str, Any]:
        """Write the outputs concurrently and return the keyword arguments for ``commit``."""
        attempt = self.new_attempt()

        def write_output(name: str) -> dict[str, tuple[DataFrame, int]]:
            output = outputs[name]
            if isinstance(output, MultiOutput):
                return _write_multi_output(output, attempt, name)
            return {name: (output, write_and_count(output, (attempt / name).path))}

        output_metadata = {
            name: {**entry, "n_rows": 0} for name, entry in self._parts().items()
        }
        for written in map_concurrently(attempt.spark, write_output, outputs):
            for name, (df, n_rows) in written.items():
                row_counts = {"n_rows": n_rows, "n_so_far": self.count(name) + n_rows}
                output_metadata[name] = {"schema": df.schema.jsonValue(), **row_counts}
        return {"attempt": attempt, "outputs": output_metadata}

    def commit(
        self, batch_id: int | str, attempt: NewFolder | None = None, **metadata: Any
    ) -> None:
        previous_commit = self.own_latest()
        super().commit(batch_id, attempt, **metadata)
        if previous_commit is not None:
            previous_commit.remove_part(STATE_OUTPUT)

    def append(self, batch_id: int | str, outputs: Mapping[str, DataFrame]) -> None:
        """Write and commit the outputs, unless this batch is already committed."""
        if not self.has(batch_id):
            self.commit(batch_id, **self.write(outputs))

    def output(self, name: str, batch_id: int | str | None = None) -> DataFrame:
        """Read an output's committed rows for the given batch, or for all batches by default."""
        commit_glob = (
            self.every_commit()
            if batch_id is None
            else format_commit_folder(self.number_of(batch_id))
        )
        if name not in self._parts():
            raise LookupError(f"no {name!r} output has been committed")
        return self.read([f"{commit_glob}/{name}"], self._parts()[name]["schema"])

    def state(self) -> DataFrame:
        """Read the ``STATE_OUTPUT`` written by the latest batch."""
        return self.output(STATE_OUTPUT, self.latest.get("batch_id"))

    def count(self, name: str) -> int:
        """Return an output's committed row count from metadata, without scanning the data."""
        return self._parts().get(name, {}).get("n_so_far", 0)

    def _parts(self) -> dict[str, dict[str, Any]]:
        return self.latest.get("outputs", {})


def _write_multi_output(
    multi_output: MultiOutput, attempt: NewFolder, name: str
) -> dict[str, tuple[DataFrame, int]]:
    observation = Observation()
    count_exprs = (
        F.count_if(F.col(_OUTPUT_COL) == output).alias(output)
        for output in multi_output.columns
    )
    df = multi_output.rows.withColumn(_OUTPUT_COL, multi_output.output).observe(
        observation, *count_exprs
    )
    df.write.partitionBy(_OUTPUT_COL).parquet((attempt / name).path)
    for output in multi_output.columns:
        (attempt / name / f"{_OUTPUT_COL}={output}").make_folder().move_to(
            attempt / output
        )
    attempt.remove_part(name)
    return {
        output: (multi_output.rows.select(*columns), observation.get[output])
        for output, columns in multi_output.columns.items()
    }
