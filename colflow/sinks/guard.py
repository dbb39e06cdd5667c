"""Refuse an overwrite whose target is also an input of the DataFrame being written.

Spark's overwrite mode deletes the target before the write job reads its input, so overwriting a
folder the plan reads from destroys the input and then fails. The check runs before anything is
deleted and compares the target with the folders the plan reads.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class OverwriteOwnInputError(ValueError):
    """The write target equals or contains a file the job reads."""


def _normal(p: str) -> tuple[str, str]:
    """The file system and the normal path of an unescaped location, which may hold spaces and ``#``."""
    scheme, found, rest = p.partition(":/")
    if not found or "/" in scheme:
        scheme, rest = "file", p
    host, slash, path = rest[1:].partition("/") if found and rest.startswith("/") else ("", "/", rest.lstrip("/"))
    return f"{scheme}://{host if scheme != 'file' else ''}", posixpath.normpath(slash + path)


def target_contains(target: str, path: str) -> bool:
    """True when ``path`` is ``target`` itself or lies below it."""
    t_root, t_path = _normal(target)
    p_root, p_path = _normal(path)
    if t_root != p_root:
        return False
    return p_path == t_path or p_path.startswith(t_path.rstrip("/") + "/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and folder, as the session's file systems read it; connects to none."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    default = jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf)
    working = p if p.isAbsolute() else p.getFileSystem(conf).getWorkingDirectory()
    return p.makeQualified(default, working).toString()


def _input_relations(df: DataFrame) -> list:
    """The file locations of the analyzed plan, which also shows what a cached DataFrame was read from."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaves.apply(i) for i in range(leaves.size())]
    relations = [r.relation() for r in relations if r.getClass().getSimpleName() == "LogicalRelation"]
    return [r.location() for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"]


def refuse_overwrite_of_input(df: DataFrame, target: str) -> None:
    """Raise :class:`OverwriteOwnInputError` naming ``target`` if the plan reads anything under it.

    Compares root folders. Only for a target inside a folder that is read are its files looked at.
    """
    target = qualified(df.sparkSession, target)
    for location in _input_relations(df):
        roots = location.rootPaths()
        for root in (roots.apply(i).toString() for i in range(roots.size())):
            read = [root]
            if not target_contains(target, root) and target_contains(root, target):
                read = [unquote(f) for f in location.inputFiles()]
            if hit := next((f for f in read if target_contains(target, f)), None):
                raise OverwriteOwnInputError(f"refusing to overwrite {target}: the job reads {hit} from it; write elsewhere first")
