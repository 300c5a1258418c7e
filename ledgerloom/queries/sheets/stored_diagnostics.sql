SELECT ledger_id, row_no, section_name, coalesce(item, '') AS item, item_value AS value_text,
       number AS value_num, coalesce(note, '') AS note
FROM diagnostic_rows
LEFT JOIN stored_numbers ON cell = regexp_replace(item_value, '%[\p{Z}\t-\r\x85]*$', '')
WHERE section_name IN ('模型健檢', 'Ridge係數排序', '同日類別關聯', '滯後類別關聯')
