"""Labels used in the workbooks. Values are matched and written verbatim."""

# Transaction types: expense and income.
EXPENSE = "支出"
INCOME = "收入"

# Maps transaction sheet headers to `ledger_rows` column names.
SHEET_COLUMNS = {
    "Date": "txn_date",
    "Type": "txn_type",
    "Category": "category",
    "Amount": "amount",
}

# Non-discretionary categories: stocks and fixed bills.
COMMITTED_CATEGORIES = ("股票", "固定帳單")

# Categories eligible for a spending cap: drinks, meals, snacks, household, leisure, clothing and
# electronics.
GOAL_CATEGORIES = (
    "飲料",
    "餐費",
    "點心/消夜",
    "居家生活",
    "娛樂/旅遊/玩具",
    "服飾/理髮",
    "3C/家電",
)

# Goal types.
BALANCE_GOAL = "balance_min"
EVENT_GOAL = "event_count_max"
CATEGORY_GOAL = "category_reduce"

# Forecast features in model order, mapping sheet label to column name.
FEATURES = {
    "DayOfWeek": "day_of_week",
    "IsWeekend": "is_weekend",
    "Lag_1": "lag_1",
    "Lag_7": "lag_7",
    "Rolling_Mean_3": "rolling_mean_3",
    "Rolling_Mean_7": "rolling_mean_7",
    "DaysToMonthEnd": "days_to_month_end",
    "DaysToPayday": "days_to_payday",
    "Low_Spend_Streak": "low_spend_streak",
}
WEEKEND_FEATURE = "IsWeekend"

# Forecasters in tie-break order, mapping forecast column name to sheet label.
FORECASTERS = {"ewma": "EWMA均線", "median": "中位數模型", "ridge": "Ridge迴歸"}

# Day patterns in ascending order of spend: frugal, normal, spending, splurge, extreme, other.
PATTERN_NAMES = ("省錢日", "一般日", "花費日", "爆買日", "極端日", "其他")

# Parameter sheet: large-event threshold, trend level, drift, weekday ratio, last calibration date.
THRESHOLD_PARAM = "大額事件門檻(P95)"
LEVEL_PARAM = "基礎消費水位(STL)"
DRIFT_PARAM = "30天趨勢漂移"
WEEKDAY_RATIO_PARAM = "週末效應倍率(STL)"
CALIBRATED_ON_PARAM = "上次校準日期"

# Metrics in sheet row order, mapping column name to sheet label.
METRICS = {
    "mae_ewma": "model_mae_ewma",
    "mae_median": "model_mae_median",
    "mae_ridge": "model_mae_ridge",
    "best_model": "model_best_winner",
    "top_feature": "model_top_feature",
    "monthly_rate": "event_lambda_monthly",
    "tail_shape": "event_tail_shape_c",
    "expected_size": "event_expected_magnitude",
    "cluster_k": "pattern_cluster_k",
    "silhouette": "pattern_silhouette_score",
}

# Day-pattern grid: the leading header cells (cluster, label, days, share, mean total), and the
# markers of its two scaler rows.
PATTERN_HEADER = ("群集", "標籤", "天數", "佔比(%)", "平均總花費")
SCALER_MEAN = "SCALER_MEAN"
SCALER_STD = "SCALER_STD"

# Diagnostics sheet sections: health rates, coefficients, same-day and lagged correlations.
HEALTH_SECTION = "模型健檢"
COEFFICIENT_SECTION = "Ridge係數排序"
SAME_DAY_SECTION = "同日類別關聯"
LAGGED_SECTION = "滯後類別關聯"
SECTIONS = (HEALTH_SECTION, COEFFICIENT_SECTION, SAME_DAY_SECTION, LAGGED_SECTION)

# Health rates as (column name, item label, note on the expected value).
HEALTH_ITEMS = (
    ("raw_rate", "is_low_raw邊際觸發率", "理論應接近25%"),
    ("streak2_rate", "Low_Spend_Streak≥2佔比", "理論預期約6%"),
    ("streak3_rate", "Low_Spend_Streak≥3佔比", "理論預期約1.5%"),
)

# Notes and placeholders: positive/negative correlation, not significant, insufficient data, N/A.
POSITIVE = "正相關"
NEGATIVE = "負相關"
NOT_SIGNIFICANT = "不顯著"
INSUFFICIENT_DATA = "資料不足"
NOT_AVAILABLE = "N/A"
