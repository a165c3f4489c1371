-- Columns of the training demographic table missing on the hold-out side, and the reverse.
select 'pasc_code_after_four_weeks' as column_name, 'train_only' as side
