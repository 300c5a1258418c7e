SELECT ledger_id, expense_count, threshold::DOUBLE AS threshold FROM exact_thresholds
