"""Make this package importable on the executors, regardless of how the application was launched."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from touchledger.plans.scratch import create_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Skipped when running from an archive, which was already distributed through ``--py-files``.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = create_application_folder(spark, "code")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified)
    _shipped_app_ids.add(app_id)
