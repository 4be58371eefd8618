"""Jobs that apply the plans and write target tables. Each is safe to rerun if interrupted."""
