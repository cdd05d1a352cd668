"""Test helper for checking that a writer streams rows to disk instead of buffering its entire input."""

import time
from pathlib import Path


def require_incremental_write(df, output_dir):
    """Coalesce `df` to one task that fails unless a part file appears under `output_dir` before its input ends."""

    def yield_and_wait_for_file(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while not any(Path(output_dir).rglob("part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds all its rows back")
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(yield_and_wait_for_file, df.schema)
