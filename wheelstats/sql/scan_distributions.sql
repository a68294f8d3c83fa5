-- scan_distributions
SELECT metadata_version, name, version, summary, description, description_content_type, author, author_email, maintainer, maintainer_email, license, keywords, classifiers, platform, home_page, download_url, requires_python, requires, provides, obsoletes, requires_dist, provides_dist, obsoletes_dist, requires_external, project_urls, uploaded_via, upload_time, filename, size, path, python_version, packagetype, comment_text, has_signature, md5_digest, sha256_digest, blake2_256_digest, license_expression, license_files
FROM distributions
