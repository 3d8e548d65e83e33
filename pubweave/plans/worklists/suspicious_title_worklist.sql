-- uses: listed_records
SELECT database, record_id, term, article_title,
       regexp_matches(title_cleaned, '(^|\PL)' || term || '(\PL|$)') AS whole_word
FROM listed_records
JOIN unnest(['editorial', 'retract', 'erratum', 'letter', 'reply', 'letter to the editor',
             'editors'' notes', 'front cover', 'cover feature', 'cover photo', 'cover picture',
             'isbn']) terms(term)
  ON contains(title_cleaned, term)
