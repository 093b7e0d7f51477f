"""Java UDFs that expose the JVM's built-in image codecs and CRC-32C to Spark SQL.

These keep image bytes in the executor JVM and avoid an imaging library dependency. The sources
in ``java/`` are compiled on first use by Janino, the compiler bundled with Spark, and the JAR is
cached in the shared directory. Janino does not support lambdas and ignores type arguments, so
the UDFs accept objects and cast them.
"""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from roadreel.workers import read_package_files, get_or_create_archive

_INSTALLED_CONF_KEY = "spark.roadreel.functionsInstalled"

# SQL function name -> (Java class, return type).
_FUNCTIONS = {
    "roadreel_decode_image": (
        "DecodeImage",
        "error STRING, width INT, height INT, pixels BINARY",
    ),
    "roadreel_encode_image": ("EncodeImage", "BINARY"),
    "roadreel_unpack_pixels": ("UnpackPixels", "BINARY"),
    "roadreel_channel_moments": (
        "ChannelMoments",
        "mean_r DOUBLE, mean_g DOUBLE, mean_b DOUBLE, var_r DOUBLE, var_g DOUBLE, var_b DOUBLE",
    ),
    "roadreel_brightness_grid": ("BrightnessGrid", "ARRAY<FLOAT>"),
    "roadreel_record_checksum": ("Records$Checksum", "BIGINT"),
    "roadreel_frame_record": ("Records$Frame", "BINARY"),
    "roadreel_encode_example": ("EncodeExample", "BINARY"),
}


def register_functions(spark: SparkSession) -> None:
    """Register the Java UDFs in the session if they are not already registered."""
    if spark.conf.get(_INSTALLED_CONF_KEY, None):
        return
    # Each source file is self-contained and compiled separately.
    compilers = {}
    for path, source in read_package_files(".java").items():
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(source.decode())
        compilers[PurePosixPath(path).stem] = compiler
    class_files = {
        f"{name.replace('.', '/')}.class": bytes(bytecode)
        for compiler in compilers.values()
        for name, bytecode in compiler.getBytecodes().items()
    }
    spark.sql(f'ADD JAR "{get_or_create_archive(spark, class_files, "jar")}"')

    # Registering by class name would require the type arguments that Janino omits.
    java_session = spark._jsparkSession
    for name, (java_class, return_type) in _FUNCTIONS.items():
        loader = compilers[java_class.partition("$")[0]].getClassLoader()
        java_udf = loader.loadClass(f"roadreel.{java_class}").newInstance()
        data_type = java_session.parseDataType(DataType.fromDDL(return_type).json())
        java_session.udf().register(name, java_udf, data_type)
    spark.conf.set(_INSTALLED_CONF_KEY, "true")
