"""Reference SQL kept beside the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file next to a job module states in plain SQL (DuckDB
dialect, over views named like the snapshot tables) what the job ``<name>``
in that module returns.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tableferry.operators", "tableferry.plans", "tableferry.sources", "tableferry.streaming")


def reference_files() -> dict[str, tuple[str, str]]:
    """``name -> (module, sql)`` for every reference SQL file in the package."""
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = (pkg, entry.read_text(encoding="utf-8"))
    return out


def reference_sql() -> dict[str, str]:
    """``name -> sql`` for every job that has reference SQL."""
    return {k: v[1] for k, v in reference_files().items()}


def job_for(name: str):
    """The job function a reference SQL file describes (same name, in a module of its package)."""
    import importlib
    import pkgutil

    pkg = reference_files()[name][0]
    for info in pkgutil.iter_modules(importlib.import_module(pkg).__path__):
        mod = importlib.import_module(f"{pkg}.{info.name}")
        if hasattr(mod, name) and callable(getattr(mod, name)):
            return getattr(mod, name)
    raise LookupError(name)
