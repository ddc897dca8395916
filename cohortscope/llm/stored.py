"""Intermediate tables in the shared checkpoint folder."""

from cohortscope.session import stored

__all__ = ["stored"]
