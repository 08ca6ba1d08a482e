"""Command line: rebuild the warehouse, or build one table and what it depends on.

    python -m civitas rebuild SOURCE_DIR [--root ROOT] [--master local[*]]
    python -m civitas table NAME SOURCE_DIR [--root ROOT] [--show 20]
    python -m civitas tables
"""

from __future__ import annotations

import argparse
import sys

from civitas.plans import build
from civitas.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civitas", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rebuild = sub.add_parser("rebuild", help="land, stage, mart, check and switch the whole warehouse")
    rebuild.add_argument("source_dir")
    table = sub.add_parser("table", help="build one table (and its inputs) and print a sample")
    table.add_argument("name", choices=sorted(build.BUILDERS))
    table.add_argument("source_dir")
    table.add_argument("--show", type=int, default=20)
    sub.add_parser("tables", help="list the tables a build writes")
    for p in (rebuild, table):
        p.add_argument("--root", default=None, help="warehouse folder (default: under spark.checkpoint.dir)")
        p.add_argument("--master", default=None, help="Spark master when not submitted to a cluster")
    args = parser.parse_args(argv)

    if args.command == "tables":
        for name, (kind, _) in build.BUILDERS.items():
            print(f"{kind:7s} {name}")
        return 0
    spark = build_session(master=args.master) if args.master else build_session()
    if args.command == "rebuild":
        build.warehouse_rebuild(spark, args.source_dir, root=args.root).orderBy("table_name").show(200, False)
    else:
        warehouse = build.Warehouse(spark, args.source_dir, root=args.root)
        warehouse.table(args.name).show(args.show, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
