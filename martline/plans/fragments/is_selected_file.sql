(regexp_full_match(file_path, '.*orders.*[.]json') OR regexp_full_match(file_path, '.*accounts.*[.]json'))
