"""Keep NumPy's BLAS single-threaded inside Python workers.

Spark already runs one Python worker per task slot; a multithreaded BLAS in every worker
oversubscribes the cores and can stall a whole stage. Worker functions call
:func:`single_threaded` first; it finds the loaded OpenBLAS and sets its thread count to one.
"""

from __future__ import annotations

import ctypes
import os

_DONE = False
_SETTERS = (
    "scipy_openblas_set_num_threads64_",
    "scipy_openblas_set_num_threads",
    "openblas_set_num_threads64_",
    "openblas_set_num_threads",
)


def single_threaded() -> None:
    global _DONE
    if _DONE:
        return
    _DONE = True
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        os.environ.setdefault(var, "1")
    import numpy  # loads the BLAS library before it is looked up

    try:
        with open("/proc/self/maps") as maps:
            libs = {line.split()[-1] for line in maps if "blas" in line.lower() and ".so" in line}
    except OSError:
        return
    for path in libs:
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for name in _SETTERS:
            fn = getattr(lib, name, None)
            if fn is not None:
                fn(1)
                return
