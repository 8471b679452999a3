"""Readers of landed tables and the flatteners that shape them into clean tables."""

from .csv_files import read_csv, write_csv
from .landed import Landed

__all__ = ["Landed", "read_csv", "write_csv"]
