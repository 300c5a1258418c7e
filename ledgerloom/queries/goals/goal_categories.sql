SELECT unnest(['飲料', '餐費', '點心/消夜', '居家生活', '娛樂/旅遊/玩具', '服飾/理髮', '3C/家電'])
           AS category,
       unnest(range(1, 8))::INT AS category_no
