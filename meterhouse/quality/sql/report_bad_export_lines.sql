-- uses: export_charges
SELECT file_id, line_no, export_id, reason, line_text FROM export_charges WHERE reason IS NOT NULL
