"""Making the package importable in Python workers.

Jobs that run Python on executors (the stateful alert streams) need this
package there. A cluster normally installs it or passes it with
``--py-files``; ``ship_package`` covers the rest by zipping the package into
the session's shared work folder once per application and adding the zip
with ``addPyFile``. The zip's name is the hash of its contents, so a folder
written by another run is reused only when it holds the same code.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerlens.sources.tables import _fs, work_root

_shipped: set[str] = set()


def _package_zip() -> bytes:
    root = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(root.rglob("*.py")):
            info = zipfile.ZipInfo(str(Path(root.name) / f.relative_to(root)), date_time=(2000, 1, 1, 0, 0, 0))
            z.writestr(info, f.read_bytes())
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every executor of ``spark``."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    data = _package_zip()
    path = f"{work_root(spark)}/ledgerlens-pkg/{hashlib.sha1(data).hexdigest()[:16]}/ledgerlens.zip"
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        out = fs.create(p, False)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
