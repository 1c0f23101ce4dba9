"""Run one job over a dataset folder from the command line.

    python -m quotewise spread_stats /data/quotes --show 20
    python -m quotewise moving_average /data/quotes --output /shared/out/ma --checkpoint-dir /shared/quotewise

Without ``--output`` the first rows are shown; with it the result is written
as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from quotewise.plans import batch, market, streams
from quotewise.session import build_session


def jobs() -> dict:
    found = {}
    for module in (batch, market, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(
        prog="python -m quotewise", description="Run a quotewise job over a dataset folder."
    )
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding quote_messages.parquet and the other tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for stores and checkpoints (spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"quotewise-{args.job}", master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
