SELECT * FROM staged ANTI JOIN stored_postings USING (id)
