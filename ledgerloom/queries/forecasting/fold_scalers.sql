SELECT ledger_id, fold, feature, mean, scale, is_constant FROM training_scalers WHERE fold >= 0
