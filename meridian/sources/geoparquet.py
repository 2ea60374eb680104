"""GeoParquet layers: Spark's Parquet files plus the ``geo`` metadata in their footers.

Spark writes the part files (overwrite semantics, one file per task); each
part file then gets the GeoParquet ``geo`` key-value metadata (column name,
WKB encoding, CRS, geometry types) in a parallel pass over the written files,
so other GeoParquet readers recognise the layer.  Reading takes each file's CRS from its own footer, so one layer may mix them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.wkb import wkb_to_geometry

GEOPARQUET_VERSION = "1.0.0"
_GROUP_BYTES = 16 << 20

# PROJJSON definition of EPSG:4326, as GeoParquet requires it in the footer.
WGS84_PROJJSON = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {"name": "WGS 84", "semi_major_axis": 6378137, "inverse_flattening": 298.257223563},
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north", "unit": "degree"},
            {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east", "unit": "degree"},
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}
WEB_MERCATOR_PROJJSON = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "ProjectedCRS",
    "name": "WGS 84 / Pseudo-Mercator",
    "base_crs": {key: value for key, value in WGS84_PROJJSON.items() if key != "$schema"},
    "conversion": {"name": "Popular Visualisation Pseudo-Mercator", "method": {"name": "Popular Visualisation Pseudo Mercator", "id": {"authority": "EPSG", "code": 1024}}},
    "coordinate_system": {
        "subtype": "Cartesian",
        "axis": [
            {"name": "Easting", "abbreviation": "X", "direction": "east", "unit": "metre"},
            {"name": "Northing", "abbreviation": "Y", "direction": "north", "unit": "metre"},
        ],
    },
    "id": {"authority": "EPSG", "code": 3857},
}
_PROJJSON = {"EPSG:4326": WGS84_PROJJSON, "EPSG:3857": WEB_MERCATOR_PROJJSON}


def geo_metadata(column: str = "geometry", crs: str | None = "EPSG:4326", geometry_types: list[str] | None = None) -> str:
    """The GeoParquet ``geo`` metadata document for one WKB column; without a ``crs`` it names none."""
    col = {"encoding": "WKB", "geometry_types": geometry_types or []}
    if crs is not None:
        if crs not in _PROJJSON:
            raise ValueError(f"layers are stored in {' or '.join(_PROJJSON)}, not {crs}")
        col["crs"] = _PROJJSON[crs]
    return json.dumps({"version": GEOPARQUET_VERSION, "primary_column": column, "columns": {column: col}})


def open_store(uri: str):
    """File system and path of a written file, for any store that Arrow can reach."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _stamp(uri: str, geo: str) -> str:
    """Copy a part file piece by piece, with the ``geo`` entry in its footer, and put the copy in its place.

    Row groups of more than ``_GROUP_BYTES`` are split, so that memory doesn't grow with them.
    """
    import pyarrow.parquet as pq
    from pyarrow import fs

    store, path = open_store(uri)
    copy = path + ".geo-tmp"
    with store.open_input_file(path) as source:
        file = pq.ParquetFile(source, buffer_size=1 << 20, pre_buffer=False)
        schema = file.schema_arrow.with_metadata({**(file.schema_arrow.metadata or {}), b"geo": geo.encode()})
        with pq.ParquetWriter(copy, schema, filesystem=store) as out:
            for group in range(file.num_row_groups):
                size = file.metadata.row_group(group)
                rows = max(1, size.num_rows * _GROUP_BYTES // max(size.total_byte_size, _GROUP_BYTES))
                for piece in file.iter_batches(rows, row_groups=[group]):
                    out.write_batch(piece.replace_schema_metadata(schema.metadata))
    store.move(copy, path)
    # Hadoop's local file system keeps a checksum beside the file written a moment
    # ago by this same job; it no longer matches the stamped content.
    folder, name = path.rsplit("/", 1)
    checksum = f"{folder}/.{name}.crc"
    if store.get_file_info(checksum).type == fs.FileType.File:
        store.delete_file(checksum)
    return uri


def write_geoparquet(df: DataFrame, path: str, column: str = "geometry", crs: str | None = "EPSG:4326",
                     geometry_types: list[str] | None = None) -> list[str]:
    """Write ``df`` (geometry as WKB in ``column``) as GeoParquet at ``path``, overwriting."""
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    files = spark.read.parquet(path).inputFiles()
    geo = geo_metadata(column, crs, geometry_types)
    if not files:
        return []
    return spark.sparkContext.parallelize(files, len(files)).map(lambda f: _stamp(f, geo)).collect()


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoParquet layer (attributes and WKB geometry) with Spark."""
    return spark.read.parquet(path)


def crs_name(geo: dict | None) -> str:
    """The CRS of a ``geo`` document's primary column as ``EPSG:n``; WGS 84, the format's default, if it names none."""
    crs = geo["columns"][geo["primary_column"]].get("crs") if geo else None
    if crs is None:
        return "EPSG:4326"
    known = crs.get("id") or {}
    if known.get("authority") == "OGC" and known.get("code") in ("CRS84", "CRS84h"):
        return "EPSG:4326"
    if known.get("authority") != "EPSG":
        raise ValueError(f"the CRS {crs.get('name')!r} has no EPSG code")
    return f"EPSG:{known['code']}"


def read_layer(spark: SparkSession, path: str | list[str], column: str = "geometry") -> DataFrame:
    """A GeoParquet layer whose files may differ in CRS: attributes, ``crs``, and ``column`` as the engine's struct.

    Coordinates stay in each file's own CRS.  Footers are read by tasks, one row
    a file, and joined by file path.
    """
    rows = spark.read.option("recursiveFileLookup", "true").parquet(*([path] if isinstance(path, str) else path))
    files = sorted(rows.inputFiles())

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(crs=[crs_name(footer_geo(file)) for file in batch["_file"]])

    listed = spark.createDataFrame([(f,) for f in files], "_file string").repartition(max(1, min(len(files), 10_000)))
    crs = listed.mapInPandas(names, "_file string, crs string")
    return (rows.drop("crs").withColumn("_file", F.input_file_name()).join(crs, "_file")
            .select(*[c for c in rows.columns if c not in ("crs", column)], "crs", wkb_to_geometry(F.col(column)).alias(column)))


def footer_geo(path: str) -> dict | None:
    """The decoded ``geo`` metadata of one written file (for inspection)."""
    import pyarrow.parquet as pq

    store, path = open_store(path)
    meta = pq.read_schema(path, filesystem=store).metadata or {}
    raw = meta.get(b"geo")
    return json.loads(raw) if raw else None
