"""Release memory freed by the application's processes back to the operating system.

Allocators retain freed pages for reuse. After fitting a model or compiling a large plan, those pages
would count against the application's memory limit for the rest of a long job. Python workers are
reused across tasks, so their pages count against the executor's limit in the same way.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_SLICE_BYTES = 2**20

type _Task[T] = Callable[[Iterator[T]], Iterator[T]]


def release_freed_memory(spark: SparkSession) -> None:
    """Trim the native heaps of this process and its JVM, where the platform supports it."""
    _trim_process_heaps()
    # Older JVMs do not support this command.
    with suppress(Py4JJavaError):
        _run_jvm_command(spark, "systemTrimNativeHeap")


def frugal[T: (pa.Array, pa.RecordBatch)](task: _Task[T]) -> _Task[T]:
    """Wrap a task to read its input in slices of about 1 MB and trim the worker's heaps afterwards.

    Tokenizing text uses many times the input size in memory. Oversized rows are never split.
    """

    @wraps(task)
    def wrapper(batches: Iterator[T]) -> Iterator[T]:
        yield from task(_slice_batches(batches))
        _trim_process_heaps()

    return wrapper


def _slice_batches[T: (pa.Array, pa.RecordBatch)](batches: Iterator[T]) -> Iterator[T]:
    for batch in batches:
        slice_rows = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, slice_rows) for start in range(0, len(batch), slice_rows)
        )


def _trim_process_heaps() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _run_jvm_command(spark: SparkSession, command: str) -> str:
    """Run a ``jcmd`` command via JMX. The MBean server is only callable through its interface."""
    lang = spark._jvm.java.lang
    new_array = spark.sparkContext._gateway.new_array
    arguments = new_array(lang.Object, 4)
    arguments[0], arguments[1] = (
        spark._jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN),
        command,
    )
    arguments[2], arguments[3] = new_array(lang.Object, 0), new_array(lang.String, 0)
    methods = lang.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
