"""Market conventions shared by all jobs."""

TRADING_DAYS = 252
MARKET_INDEX = "^MKT"

# Each factor set maps column names to the display names used in reports and file headers.
FIVE_FACTORS = {
    "mkt_rf": "Mkt-RF",
    "smb": "SMB",
    "hml": "HML",
    "rmw": "RMW",
    "cma": "CMA",
}
STYLE_FACTORS = {
    "size_exposure": "SIZE",
    "mom12m": "MOM12M",
    "vol60": "VOL60",
    "beta": "BETA",
}
