"""civitas: a PySpark engine for city open data.

Landed public feeds (feature pages, paged reports, transit archives, gauge
responses, monitor summaries) are cleaned into typed staging tables, tagged
with the neighborhood polygon that contains each point, and rolled up into
the marts and headline reports a city dashboard reads.  Every step is a
DataFrame transformation that Spark plans and runs; nothing is collected to
the driver except small scalars and loud-failure samples.
"""

from civitas.config import CityConfig, DEFAULT_CONFIG

__all__ = ["CityConfig", "DEFAULT_CONFIG"]
