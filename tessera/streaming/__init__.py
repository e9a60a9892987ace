"""Running aggregates over tables read as append-only streams."""
