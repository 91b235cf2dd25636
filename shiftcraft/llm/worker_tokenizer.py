"""One tokenizer per Python worker."""

from __future__ import annotations

import os
import sys
from types import ModuleType

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOLDER = "shiftcraft_worker_tokenizer"


def worker_tokenizer(tokenizer_json: str):
    """The tokenizer of ``tokenizer_json``, without padding and truncation, built once per worker.

    A worker runs many tasks, and memory of a tokenizer is not all returned when it is dropped.
    Functions sent by value get new globals with each task, so the tokenizer is kept in a module
    entry of its own. It encodes with the cores of a task (two threads at least), where the library
    would start one thread for every core of the machine in each worker.
    """
    holder = sys.modules.setdefault(HOLDER, ModuleType(HOLDER))
    if getattr(holder, "source", None) != tokenizer_json:
        cores = os.environ.get("OMP_NUM_THREADS", "")  # Spark sets it to spark.task.cpus
        os.environ.setdefault("RAYON_NUM_THREADS", str(max(2, int(cores) if cores.isdigit() else 1)))
        from tokenizers import Tokenizer

        holder.tokenizer = None  # let go of another one first
        holder.tokenizer = Tokenizer.from_str(tokenizer_json)
        holder.tokenizer.no_padding()
        holder.tokenizer.no_truncation()
        holder.source = tokenizer_json
    return holder.tokenizer
