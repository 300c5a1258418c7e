SELECT ledger_id, fold, feature, feature_no, coef, intercept FROM ridge_models WHERE fold >= 0
