-- The action history as copied into the lake: every row, values unchanged.
SELECT project_code, item_no, process_date, action FROM item_actions
