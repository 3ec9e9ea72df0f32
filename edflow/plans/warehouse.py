"""Folder layout of the written tables under one base path."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """Paths of every table the jobs write, under ``base``."""

    base: str

    def _p(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    @property
    def log_batches(self) -> str:
        return self._p("log_batches")

    @property
    def log_events(self) -> str:
        return self._p("log_events")

    @property
    def registry_months(self) -> str:
        return self._p("registry_months")

    @property
    def units(self) -> str:
        return self._p("units")

    @property
    def boxes(self) -> str:
        return self._p("boxes")

    @property
    def stays(self) -> str:
        return self._p("stays")

    def mart(self, name: str) -> str:
        return self._p(f"marts/{name}")

    @property
    def cursor(self) -> str:
        return self._p("state/cursor")

    def report(self, name: str) -> str:
        return self._p(f"reports/{name}")

    def staging(self, name: str) -> str:
        return self._p(f"staging/{name}")
