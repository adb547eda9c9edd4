import datetime
import math

import pandas as pd


def norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def rows_of(records, cols):
    return sorted((tuple(norm_value(r[c]) for c in cols) for r in records), key=repr)


def same_rows(df, con, sql):
    got = [r.asDict() for r in df.collect()]
    exp = con.execute(sql).fetchdf().to_dict("records")
    g, e = rows_of(got, df.columns), rows_of(exp, df.columns)
    return g == e, g, e
